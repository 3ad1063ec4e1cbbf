"""Column-expression helpers: typed JSON reads, amount arithmetic, size bands and alert text."""
