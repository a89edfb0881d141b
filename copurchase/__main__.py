from copurchase.cli import main

main()
