"""Entry point for ``python -m meterbook JOB ...``."""

from meterbook.cli import main

main()
