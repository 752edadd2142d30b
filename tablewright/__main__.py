"""Entry point for ``python -m tablewright JOB INPUT WAREHOUSE``."""

from tablewright.cli import main

if __name__ == "__main__":
    main()
