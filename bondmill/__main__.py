"""CLI entry point: ``python -m bondmill`` or ``spark-submit bondmill/__main__.py``."""

from bondmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
