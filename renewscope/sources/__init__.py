"""Reading and writing: warehouse tables, code lists, documents and reports."""
