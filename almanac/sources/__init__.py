"""Sources: parsing of saved response tables, web readers and file sinks."""
