"""Entry point for ``python -m kilnwatch`` and spark-submit."""

from kilnwatch.cli import main

if __name__ == "__main__":
    main()
