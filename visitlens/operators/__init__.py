"""DataFrame-to-DataFrame operators over the site's logs and catalogs."""
