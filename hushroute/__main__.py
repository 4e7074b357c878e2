"""Run a job: ``python -m hushroute --help``, or pass this file to ``spark-submit``."""

from hushroute.cli import main

main()
