"""Entry point for ``python -m cubeloom`` and ``spark-submit``."""

from cubeloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
