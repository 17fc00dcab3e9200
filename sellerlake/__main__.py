"""Entry point for ``python -m sellerlake`` and for ``spark-submit``."""

from sellerlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
