"""Jobs: each reads the stored tables under a folder, runs operators and writes its outputs."""
