"""DataFrame-to-DataFrame building blocks: layers, checks, windows, hierarchy and merges."""
