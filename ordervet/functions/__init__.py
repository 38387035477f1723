"""Column functions: number and text formats, JSON and Avro message codecs."""
