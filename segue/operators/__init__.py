"""DataFrame-in, DataFrame-out building blocks. They read no files and write only scratch data."""
