"""CLI entry point for ``python -m servocast`` and ``spark-submit``."""

from servocast.cli import main

if __name__ == "__main__":
    main()
