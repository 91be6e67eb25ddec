"""Entry point for ``python -m depthline`` and for ``spark-submit``."""

from depthline.cli import main

if __name__ == "__main__":
    main()
