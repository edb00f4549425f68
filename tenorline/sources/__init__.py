"""Storage and network I/O for inputs, published tables and documents."""
