"""Panel operators: lazy DataFrame -> DataFrame functions over any
(entity, period, measures) table. Keys, measures and window lengths are
arguments; the report's names live in `almanac.schemas`."""
