"""CLI entry point for ``python -m pagetide``."""

from pagetide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
