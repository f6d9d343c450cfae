"""Sources and sinks: datasets, file directories, bucket listing pages, archives and persisted tables."""
