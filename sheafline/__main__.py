"""Run a job from the command line or through ``spark-submit``."""

from sheafline.cli import main

if __name__ == "__main__":
    main()
