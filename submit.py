"""Entry point for ``spark-submit``. Accepts the same commands as ``python -m marketspark``."""

from marketspark.cli import main

if __name__ == "__main__":
    main()
