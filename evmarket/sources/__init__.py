"""Table scans, delimited/ZIP/HTML readers and file sinks."""
