"""CLI entry point. Run `python -m tidemill --help` for usage."""

from tidemill.cli import main

if __name__ == "__main__":
    main()
