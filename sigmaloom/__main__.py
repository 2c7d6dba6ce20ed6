"""Job entry point. Run `python -m sigmaloom <job> ...` or pass this file to `spark-submit`."""

from sigmaloom.cli import main

if __name__ == "__main__":
    main()
