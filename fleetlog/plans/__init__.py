"""Jobs over a data folder: each public function takes ``(spark, data_dir, **params)``."""
