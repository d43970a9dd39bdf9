"""DataFrame -> DataFrame building blocks.  Each accepts batch DataFrames and,
where Spark allows the operation on a stream, streaming ones too."""
