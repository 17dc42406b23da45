"""Entry point for ``python -m throngmeter`` and for ``spark-submit``."""

from throngmeter.cli import main

if __name__ == "__main__":
    main()
