"""Preparing text corpora for language-model training, as Spark jobs.

Filtering (`toxicity`, `line_frequency`), removing repeats (`line_dedup`, `simhash`, `digests`) and
benchmark leaks (`decontamination`), scoring and counting (`katz`, `token_counts`, `phrases`), and
turning texts into training input (`packing`, `chat`, `fill_in_middle`, `warc`). Every operator takes DataFrames and returns DataFrames;
intermediate tables go to the shared folder that ``spark.checkpoint.dir`` names.
"""
