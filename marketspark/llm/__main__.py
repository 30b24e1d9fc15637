"""Entry point for ``python -m marketspark.llm``."""

from marketspark.llm.cli import main

if __name__ == "__main__":
    main()
