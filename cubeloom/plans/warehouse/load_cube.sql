FROM facts
