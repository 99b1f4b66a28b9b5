"""Entry point for ``python -m moodtape`` and for ``spark-submit``."""

from moodtape.cli import main

if __name__ == "__main__":
    main()
