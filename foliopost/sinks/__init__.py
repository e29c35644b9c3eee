"""Output sinks. A repeated write either overwrites its own date or batch, or fails; it never duplicates rows."""
