"""Reading landed feeds and the run manifest, with explicit schemas, and
parsing the vendor's JSON bodies on the executors."""
