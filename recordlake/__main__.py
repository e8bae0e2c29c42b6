"""CLI entry point for `python -m recordlake` and `spark-submit recordlake/__main__.py`."""

import logging

from recordlake.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recordlake").setLevel(logging.INFO)
    main()
