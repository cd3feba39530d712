"""Column expressions (``Column -> Column``) used across the jobs."""
