"""Entry point for ``python -m corpusmill`` and ``spark-submit``."""

from corpusmill.cli import main

if __name__ == "__main__":
    main()
