"""DataFrame -> DataFrame building blocks of the fleet jobs."""
