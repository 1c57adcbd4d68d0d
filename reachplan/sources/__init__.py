"""Reading the four outreach inputs and writing the outreach lists."""
