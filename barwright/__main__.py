from barwright.cli import main

main()
