"""Raw input readers, export writers and warehouse table management."""
