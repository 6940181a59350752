"""Entry point for `python -m starloom`."""

from starloom.cli import main

if __name__ == "__main__":
    main()
