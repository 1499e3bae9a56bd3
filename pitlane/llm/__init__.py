"""Operations for preparing training text: deduplication, scoring, filtering,
archiving, search, mixing and tokenising.  Nothing else in the library needs
this subpackage."""
