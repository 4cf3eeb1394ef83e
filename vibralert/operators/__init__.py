"""DataFrame -> DataFrame transforms; each works on batch and streaming frames."""
