"""Jobs that write outputs: the batch run over raw files, and incremental refreshes."""
