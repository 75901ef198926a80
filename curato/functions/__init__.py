"""Column expressions: dates, lenient numbers, links, regions, rank labels,
price bands, price-list statistics and the free-text rules."""
