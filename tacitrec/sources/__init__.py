"""Data sources and sinks: declared schemas, files, versioned outputs, logs and the model store."""
