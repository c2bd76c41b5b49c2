"""Entry point for ``python -m loamline`` and ``spark-submit``."""

from loamline.cli import main

if __name__ == "__main__":
    main()
