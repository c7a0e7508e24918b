"""Entry point for ``python -m fairsketch`` and ``spark-submit``."""

from fairsketch.cli import main

if __name__ == "__main__":
    main()
