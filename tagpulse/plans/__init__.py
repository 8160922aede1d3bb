"""Jobs and named queries. Every query function takes ``(spark, data_dir)``,
reads the forum tables under ``data_dir`` and returns a DataFrame."""
