"""Column expressions shared by batch and streaming jobs. All run natively in the JVM."""
