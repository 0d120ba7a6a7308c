"""Operations for preparing training text: search, de-duplication,
tokenising, filtering, privacy and packing, all as Spark jobs."""
