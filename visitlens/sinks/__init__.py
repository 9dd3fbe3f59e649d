"""Writers for reports and stored tables: JDBC, columnar files and text."""
