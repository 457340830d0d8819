"""Reading and writing web archives compressed with Zstandard (``.warc.zst``)."""
