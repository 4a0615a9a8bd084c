"""Entry point for ``python -m quayside`` and ``spark-submit quayside/__main__.py``."""

from quayside.cli import main

if __name__ == "__main__":
    main()
