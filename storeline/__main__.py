"""Entry point for ``python -m storeline`` and ``spark-submit storeline/__main__.py``."""

from storeline.cli import main

if __name__ == "__main__":
    main()
