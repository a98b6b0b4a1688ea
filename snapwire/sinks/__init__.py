"""Writers: Kafka producer profiles and the file outbox, and folders that appear whole (write-once, replace)."""
