"""Makes the corpus jobs runnable with `python -m polyloom.llm`."""

from polyloom.cli import main

if __name__ == "__main__":
    main(package="polyloom.llm")
