"""Starts the main job: `spark-submit --py-files visitlens.zip site_reports.py --help`."""

from visitlens.plans.reports import main

if __name__ == "__main__":
    main()
