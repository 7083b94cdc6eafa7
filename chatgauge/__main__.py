"""Entry point for `python -m chatgauge` and `spark-submit`."""

from chatgauge.cli import main

main()
