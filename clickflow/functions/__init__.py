"""Pure column expressions that run in the JVM and behave the same in batch and streaming plans."""
