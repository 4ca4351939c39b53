"""Makes the package runnable with `python -m polyloom`."""

from polyloom.cli import main

if __name__ == "__main__":
    main()
