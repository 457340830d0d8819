"""Near-duplicate document detection using MinHash LSH with tensored banding."""
