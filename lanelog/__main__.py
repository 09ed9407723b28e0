"""Entry point for `python -m lanelog` and `spark-submit`."""

from lanelog.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
