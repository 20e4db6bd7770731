"""Entry point for ``python -m staycast``."""

from staycast.cli import main

main()
