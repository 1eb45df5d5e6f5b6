"""``DataFrame -> DataFrame`` building blocks, composable with ``DataFrame.transform``."""
