"""Table operators: ``DataFrame -> DataFrame``, lazy, no actions."""
