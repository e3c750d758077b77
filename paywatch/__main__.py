"""``python -m paywatch``: run one job from the command line."""

from paywatch.cli import main

main()
