"""The warehouse data model: table schemas, feed and dimension settings, batches and calendar."""
