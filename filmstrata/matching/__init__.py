"""Film matching: duplicate detection across ids and nearest-neighbour search for comparable films."""
